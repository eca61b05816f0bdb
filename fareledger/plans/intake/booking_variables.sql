WITH defined AS (
    SELECT b.booking_id, v.code AS variable, if(trim(v.formula) <> '', v.formula, NULL) AS formula,
        [s FOR s IN v.specs IF s.gds = 0 OR s.gds = b.gds][1] AS spec,
        [replace(replace(l, chr(13), ''), chr(10), '')
            FOR l IN string_split(b.raw_record, chr(13) || chr(10))] AS lines
    FROM bookings b
    JOIN master_data v ON v.kind = 'VARIABLE' AND v.var_type = 1
    WHERE b.booking_id IN (SELECT booking_id FROM billing_queue)
), found AS (
    SELECT *, [l FOR l IN lines IF starts_with(l, spec.prefix) AND contains(l, spec.marker)][-1]
        AS hit,
        substr(hit, instr(hit, spec.marker) + length(spec.marker)) AS rest
    FROM defined
    WHERE formula IS NULL AND spec IS NOT NULL
), plain AS (
    SELECT booking_id, variable,
        coalesce(if(spec.length_type = 0,
            array_to_string([rest[i] FOR i IN range(1, length(rest) + 1)
                IF i BETWEEN spec.start_at AND spec.start_at + spec.width - 1], ''),
            rest), '') AS content
    FROM found
), pieces AS (
    SELECT booking_id, variable, unnest(parts) AS piece, generate_subscripts(parts, 1) AS place
    FROM (SELECT *, regexp_extract_all(formula, '(?s)Z!VAR_[^!]*!|.') AS parts FROM defined)
)
SELECT * FROM plain
UNION ALL
SELECT f.booking_id, f.variable,
    replace(replace(string_agg(coalesce(p.content, piece), '' ORDER BY place), '&', ''), '+', '')
FROM pieces f
LEFT JOIN plain p ON p.booking_id = f.booking_id AND piece = 'Z!VAR_' || p.variable || '!'
GROUP BY f.booking_id, f.variable
