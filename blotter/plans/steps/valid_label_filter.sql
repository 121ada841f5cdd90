SELECT id, arrest FROM incidents WHERE arrest IN ('true', 'false')
