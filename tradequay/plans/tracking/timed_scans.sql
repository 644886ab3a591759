SELECT * EXCLUDE parsed,
       if(year(parsed) > 0 AND strftime(parsed, '%Y-%m-%d %H:%M:%S') = trim(change_time, ' '), parsed, NULL)
           AS event_time
FROM (SELECT *, try_strptime(trim(change_time, ' '), '%Y-%m-%d %H:%M:%S') AS parsed FROM track_points)
