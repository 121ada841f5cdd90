-- The record lines with their 22 fields as the list f, which is null for a malformed line, and their point.
WITH split AS (
    SELECT *, CASE WHEN regexp_full_match(line_text || ',', '(("([^"]|"")*"|[^",]*),){22}') THEN [
                  nullif(if(raw LIKE '"%', replace(raw[2:-2], '""', '"'), raw), '')
                  FOR raw IN regexp_extract_all(line_text || ',', '("(?:[^"]|"")*"|[^",]*),', 1)
              ] END AS f
    FROM incident_lines
    WHERE trim(line_text, ' ') != ''
      AND line_text != 'ID,Case Number,Date,Block,IUCR,Primary Type,Description,Location Description,Arrest,Domestic,'
          || 'Beat,District,Ward,Community Area,FBI Code,X Coordinate,Y Coordinate,Year,Updated On,y,x,Channel'
),
numbers AS (
    SELECT *, [
               if(regexp_full_match(t, ' *[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)? *') AND isfinite(TRY_CAST(t AS DOUBLE)),
                  TRY_CAST(t AS DOUBLE), NULL)
               FOR t IN [f[21], f[20]]
           ] AS xy
    FROM split
)
SELECT line_id, file_name, line_text, f, xy[1] AS x, xy[2] AS y FROM numbers
