WITH cited AS (${cited_notes}), searches(query_text) AS (
    VALUES ('housing status and homelessness risk factors'), ('social determinants of health'),
           ('psychiatric and substance use history'), ('recent emergency department visits'),
           ('discharge planning and follow-up needs')
), ${note_distances}
SELECT patient_id, query_text AS topic, note_id, distance,
       list_contains(source_note_ids, note_id) AS is_cited
FROM measured JOIN cited USING (patient_id)
QUALIFY row_number() OVER (PARTITION BY patient_id, query_text ORDER BY distance, note_id) = 1
