WITH tokens AS (
    SELECT DISTINCT recommendation_resource_name AS recommendationId,
        string_split(recommendationId, '/')[2] AS ownId,
        regexp_replace(translate(string_split(recommendationId, '/')[-1], '-_', '+/'),
            '[^[:alnum:]+/]', '', 'g') AS token
    FROM recommendations
), decoded AS (
    -- The token is filled up with zero bits, and the bytes that these complete are cut off again.
    SELECT *, regexp_extract_all(hex(from_base64(token || repeat('A', 4 - len(token) % 4))), '..')
        [:len(token) * 6 // 8] AS bytes
    FROM tokens
), searched AS (
    SELECT *, regexp_extract_all(
        array_to_string([if(byte BETWEEN '30' AND '39', byte[2], ' ') FOR byte IN bytes], ''),
        '\d{5,15}') AS runs
    FROM decoded
)
SELECT recommendationId, ownId,
    coalesce([run FOR run IN runs IF run IS DISTINCT FROM replace(ownId, '-', '')][1], ownId)
        AS parsedOcid
FROM searched
