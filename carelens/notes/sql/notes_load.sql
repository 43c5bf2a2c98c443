SELECT rank() OVER (ORDER BY note_date DESC NULLS FIRST, note_id) AS position,
       * EXCLUDE (created_at)
FROM clinical_notes
