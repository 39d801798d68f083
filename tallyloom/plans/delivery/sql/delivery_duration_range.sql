SELECT min(minutes) AS shortest_minutes, max(minutes) AS longest_minutes,
       longest_minutes - shortest_minutes AS duration_range_minutes
FROM runs WHERE delivered
