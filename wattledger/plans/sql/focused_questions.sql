-- Each question's intent, with the site and dates in focus.
-- uses: conversation_focus
SELECT question_id, intent, facility_id, start_date, end_date
FROM conversation_focus JOIN questions USING (question_id)
