-- Needs searches(query_text). Ends with measured: every kept note's distance from every search.
${indexed_notes}, search_slots(query_text, slot, weight) AS (
    WITH texts(id, text) AS (SELECT query_text, query_text FROM searches)
    ${hashed_words}
), search_norms AS (
    SELECT query_text, sqrt(sum(weight * weight)) AS length FROM search_slots GROUP BY query_text
), dots AS (
    SELECT query_text, note_id, sum(s.weight * n.weight) AS dot
    FROM search_slots s JOIN note_slots n USING (slot) GROUP BY ALL
), measured AS (
    SELECT pairs.*, round(1 - coalesce(dot / (sqrt(squared_norm) * length), 0), 9) AS distance
    FROM (SELECT * FROM searches, kept_notes) pairs
    LEFT JOIN dots USING (query_text, note_id)
    LEFT JOIN note_norms USING (note_id)
    LEFT JOIN search_norms USING (query_text)
)
