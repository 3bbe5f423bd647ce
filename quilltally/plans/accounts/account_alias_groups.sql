WITH RECURSIVE links(member, token, weight) AS (
    SELECT user_id, user_name, if(type_id = 1, 1, 0) FROM actions WHERE user_id IS NOT NULL
    UNION ALL
    SELECT user_id, user_name, 0 FROM users
), shared AS (
    SELECT DISTINCT member, min(member) OVER (PARTITION BY token) AS other
    FROM links
    WHERE token IS NOT NULL
), neighbours AS (
    SELECT member, other FROM shared UNION SELECT other, member FROM shared
), labels(member, leader) USING KEY (member) AS (
    SELECT DISTINCT member, member FROM links
    UNION ALL
    SELECT neighbours.other, min(labels.leader)
    FROM labels
    JOIN neighbours USING (member)
    JOIN recurring.labels known ON known.member = neighbours.other
    WHERE labels.leader < known.leader
    GROUP BY neighbours.other
), sizes AS (
    SELECT leader, count(DISTINCT member) AS members, count(DISTINCT token) AS tokens,
           sum(weight)::BIGINT AS weight
    FROM links JOIN labels USING (member)
    GROUP BY leader
)
SELECT member AS user_id, leader AS person_id, members AS n_ids, tokens AS n_names, weight AS saves
FROM labels JOIN sizes USING (leader)
