SELECT x, y, CASE WHEN id BETWEEN -2147483648 AND 2147483647 THEN id::INTEGER END AS "ID",
       case_number AS "CaseNumber", date_text AS "Date", block AS "Block", iucr AS "IUCR",
       primary_type AS "PrimaryType", description AS "Description", location_description AS "LocationDescription",
       arrest AS "Arrest", domestic AS "Domestic", beat AS "Beat", district AS "District", ward AS "Ward",
       community_area AS "CommunityArea", fbi_code AS "FBICode", x_coordinate AS "XCoordinate",
       y_coordinate AS "YCoordinate", year_text AS "Year", updated_on AS "UpdatedOn", zip_code AS "ZIPCode"
FROM incidents
