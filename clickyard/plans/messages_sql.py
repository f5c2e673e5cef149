"""DuckDB reference queries for :mod:`clickyard.plans.messages`.

DuckDB rejects single-quoted JSON and trailing text after an object; the parser tests cover both.
"""

# Add each message's parsed JSON object (if any), its 64-bit number and the parse outcome.
WITH_CLASSIFIED_MESSAGES = r"""
WITH objects AS (
    SELECT *, CASE WHEN try(json_type(payload)) = 'OBJECT' THEN payload::JSON END AS doc
    FROM json_messages
), classified AS (
    SELECT *, doc ->> '$.foo' AS foo, (doc -> '$.number')::VARCHAR AS number_text,
           regexp_full_match(number_text, '-?\d+') AS is_integer,
           CASE WHEN is_integer THEN try_cast(number_text AS BIGINT) END AS number,
           CASE WHEN regexp_full_match(coalesce(payload, ''), '[ \t\r\n]*') THEN 'blank'
                WHEN doc IS NULL THEN 'not_object'
                WHEN coalesce(number_text, 'null') = 'null' THEN 'missing'
                WHEN try_cast(number AS INTEGER) IS NOT NULL THEN 'fits'
                WHEN number IS NOT NULL THEN 'needs_64_bits'
                WHEN is_integer THEN 'too_large'
                ELSE 'wrong_type' END AS outcome
    FROM objects
)"""

DECLARED_FIELDS = f"""{WITH_CLASSIFIED_MESSAGES}
SELECT message_id, foo, try_cast(number AS INTEGER) AS number FROM classified
"""

WIDE_FIELDS = f"""{WITH_CLASSIFIED_MESSAGES}
SELECT message_id, foo, number, outcome = 'needs_64_bits' AS lost_as_int FROM classified
"""

OUTCOMES_BY_PRODUCER = f"""{WITH_CLASSIFIED_MESSAGES}
SELECT producer, outcome, count(*) AS messages, min(message_id) AS first_message_id
FROM classified GROUP BY producer, outcome
"""

FIELD_TYPES = rf"""{WITH_CLASSIFIED_MESSAGES}, seen AS (
    SELECT field.key AS field_name, count(*) AS messages,
           CASE WHEN field.type = 'VARCHAR' THEN 'string'
                WHEN field.type IN ('NULL', 'BOOLEAN', 'ARRAY', 'OBJECT') THEN lower(field.type)
                WHEN NOT regexp_full_match(field.value::VARCHAR, '-?\d+') THEN 'double'
                WHEN try_cast(field.value::VARCHAR AS INTEGER) IS NOT NULL THEN 'int'
                WHEN try_cast(field.value::VARCHAR AS BIGINT) IS NOT NULL THEN 'bigint'
                ELSE 'double' END AS value_type
    FROM classified, json_each(doc) AS field GROUP BY field_name, value_type
)
SELECT field_name, value_type, messages,
       CASE WHEN types IS NULL THEN 'null'
            WHEN len(types) = 1 THEN types[1]
            WHEN list_has_all(['int', 'bigint'], types) THEN 'bigint'
            WHEN list_has_all(['int', 'bigint', 'double'], types) THEN 'double'
            ELSE 'mixed' END AS field_type
FROM (SELECT *, list(value_type) FILTER (value_type <> 'null') OVER of_field AS types
      FROM seen WINDOW of_field AS (PARTITION BY field_name))
"""

NUMBER_BUCKETS = f"""{WITH_CLASSIFIED_MESSAGES}
SELECT ((number % 20 + 20) % 20)::INTEGER AS bucket_no, count(*) AS row_count,
       min(number) AS min_number, max(number) AS max_number,
       sum(number)::DECIMAL(38, 0) AS number_sum, 1::BIGINT AS data_files
FROM classified WHERE number IS NOT NULL GROUP BY bucket_no
"""
