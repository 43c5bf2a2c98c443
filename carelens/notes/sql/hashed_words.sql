-- Needs texts(id, text). Gives the non-zero slots of each text's vector.
SELECT id, ('0x' || digest[1:8])::BIGINT % 384 AS slot,
       sum(if(('0x' || digest[9])::INT % 2 = 0, 1, -1))::DOUBLE AS weight
FROM (SELECT id, md5(unnest(regexp_extract_all(lower(text), '[\p{L}\p{N}]+'))) AS digest FROM texts)
GROUP BY ALL
HAVING weight <> 0
