WITH searches(query_text) AS (SELECT ${summary_search}), ${note_distances}
SELECT patient_id, count(*) AS indexed_notes,
       list(note_id ORDER BY distance, note_id)[:10] AS source_note_ids,
       min(distance) AS best_distance,
       array_to_string(list(
           concat('Note Type: ', note_type, chr(10), 'Date: ', date_text, chr(10),
                  'Content: ', note_text) ORDER BY distance, note_id
       )[:10], chr(10) || chr(10)) AS context
FROM measured
GROUP BY patient_id
