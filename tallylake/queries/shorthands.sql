-- Functions of one column or text literal. Each may use those below it.

CREATE MACRO clean(arg) AS nullif(nullif(nullif(trim(arg, ' '), ''), 'None'), 'nan');

CREATE MACRO amount(arg) AS
    CASE WHEN regexp_full_match(trim(arg, ' '), '-?[0-9]{1,13}(\.[0-9]{1,2})?')
         THEN try_cast(trim(arg, ' ') AS DECIMAL(18, 2)) END;

CREATE MACRO day_of(arg) AS
    CASE WHEN regexp_full_match(trim(arg, ' '), '[0-9]{1,2}/[0-9]{1,2}/(19|20)[0-9]{2}')
         THEN try_strptime(trim(arg, ' '), '%d/%m/%Y')::DATE END;

CREATE MACRO utc_date(arg) AS (arg AT TIME ZONE 'UTC')::DATE;

CREATE MACRO normal_name(arg) AS translate(lower(arg), ' .-çãõáéíóú', '___caoaeiou');

-- DuckDB's own parser also accepts trailing commas, NaN and Infinity.
CREATE MACRO strict_json(arg) AS
    CASE WHEN NOT regexp_matches(
        regexp_replace(arg, '"(\\.|[^"\\])*"', '""', 'g'), '(?i),\s*[\]}]|nan|inf'
    ) THEN try_cast(arg AS JSON) END;

-- The text of a key of the column named record.
CREATE MACRO text_at(arg) AS
    CASE WHEN json_type(record, '/' || arg) = 'DOUBLE'
         THEN regexp_replace(json_extract_string(record, '/' || arg), '\.0$', '')
         ELSE json_extract_string(record, '/' || arg) END;
