WITH first_logins AS (
    SELECT created, user_name,
           (SELECT min(time) FROM actions
            WHERE actions.user_id = users.user_id AND type_id = 2 AND time >= created) AS login_at
    FROM users
    WHERE created IS NOT NULL
), first_uploads AS (
    SELECT *, (SELECT min(started) FROM jobs
               WHERE userid = user_name AND type = 'Create Document'
                 AND started >= login_at) AS upload_at
    FROM first_logins
), first_recognitions AS (
    SELECT *, (SELECT min(started) FROM jobs
               WHERE userid = user_name AND module_name = 'CITlabHtrAppModule'
                 AND started >= upload_at) AS recognition_at
    FROM first_uploads
), first_exports AS (
    SELECT *, (SELECT min(started) FROM jobs
               WHERE userid = user_name AND type = 'Export Document'
                 AND started >= recognition_at) AS export_at
    FROM first_recognitions
)
SELECT date_trunc('month', created)::DATE AS signup_month, count(*) AS registered,
       count(login_at) AS logged_in, count(upload_at) AS uploaded,
       count(recognition_at) AS recognised, count(export_at) AS exported
FROM first_exports
GROUP BY signup_month
