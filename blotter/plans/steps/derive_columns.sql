SELECT x AS "X", y AS "Y", case_number AS "CaseNumber", occurred_at AS "CrimeTimestamp" FROM {{timed_incidents}}
