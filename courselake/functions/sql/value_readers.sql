-- Each macro takes one argument, which must not contain parentheses.

CREATE MACRO as_number(raw) AS
    CASE WHEN regexp_full_match(raw, ' *[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)? *')
          AND isfinite(try_cast(raw AS DOUBLE)) THEN try_cast(raw AS DOUBLE) END;

CREATE MACRO as_integer(raw) AS
    try_cast(regexp_extract(raw, '^ *([+-]?[0-9]+)(\.0)? *$', 1) AS BIGINT);

CREATE MACRO as_date(raw) AS
    CASE WHEN regexp_full_match(raw, '(?s) *([0-9]{8} *|[0-9]{4}-[0-9]{2}-[0-9]{2}([T ].*)?)')
          AND NOT starts_with(trim(raw, ' '), '0000')
         THEN try_strptime(left(replace(trim(raw, ' '), '-', ''), 8), '%Y%m%d')::DATE END;

CREATE MACRO stripped(raw) AS
    regexp_replace(raw, '^[\pZ\t-\r\x1c-\x1f\x85]+|[\pZ\t-\r\x1c-\x1f\x85]+$', '', 'g');

CREATE MACRO utc_day(stamp) AS
    make_timestamp(epoch_us(stamp))::DATE;

CREATE MACRO raw_text(member) AS
    CASE WHEN member IS NULL THEN ''
         WHEN json_type(member) = 'DOUBLE' THEN regexp_replace(member ->> '$', '\.0$', '')
         ELSE member ->> '$' END;

CREATE MACRO type_name(member) AS
    CASE WHEN json_type(member) = 'VARCHAR' THEN 'string'
         WHEN json_type(member) IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN 'number'
         ELSE lower(json_type(member)) END;

CREATE MACRO encoded_birth_year(id) AS
    CASE WHEN length(id) = 9 AND regexp_matches(id, '^[SsTt][0-9]{2}') THEN
        CASE WHEN id[1] IN ('T', 't') THEN 2000 + try_cast(id[2:3] AS INT)
             WHEN id[2:3] >= '68' THEN 1900 + try_cast(id[2:3] AS INT) END END;

CREATE MACRO born_before_1968(id) AS
    regexp_matches(id, '^S[0-9]{2}') AND id[2:3] < '68';
