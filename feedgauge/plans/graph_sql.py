"""DuckDB reference query for the connected components of the message graph."""

CONTACT_COMPONENTS = """
WITH RECURSIVE contacts AS (
    SELECT user_id, receiver_id AS contact FROM message_actions WHERE user_id != receiver_id
    INTERSECT SELECT receiver_id, user_id FROM message_actions),
reach(origin, user_id) AS (
    SELECT user_id, user_id FROM contacts GROUP BY user_id HAVING user_id < min(contact)
    UNION SELECT origin, contact FROM reach JOIN contacts USING (user_id) WHERE contact > origin)
SELECT user_id, contacts, component_id, count(*) OVER (PARTITION BY component_id) AS component_size
FROM (SELECT user_id, min(origin) AS component_id FROM reach GROUP BY user_id)
JOIN (SELECT user_id, count(*) AS contacts FROM contacts GROUP BY user_id) USING (user_id)"""
