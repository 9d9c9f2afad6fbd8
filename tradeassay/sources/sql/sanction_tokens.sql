WITH remarks AS (
    SELECT lower(string_split(line_text, ',')[12]) AS remark,
           unnest(['nationality:', 'country:', 'citizen of ']) AS marker
    FROM sanction_lines
), mentions AS (
    SELECT split_part(substr(remark, instr(remark, marker) + length(marker), 40), ';', 1) AS mention
    FROM remarks WHERE contains(remark, marker)
), places AS (
    SELECT rtrim(regexp_replace(mention, '^[\pZ\t-\r\x85]+|[\pZ\t-\r\x85]+$', '', 'g'), '.') AS place,
           true AS listed
    FROM mentions WHERE place <> ''
    UNION ALL
    SELECT place, false FROM sanctioned_places
)
SELECT translate(lower(regexp_replace(place, '^[\pZ\t-\r\x85]+|[\pZ\t-\r\x85]+$', '', 'g')),
                 ' -', '__') AS token,
       bool_or(NOT listed) AS built_in, bool_or(listed) AS in_list
FROM places GROUP BY token
