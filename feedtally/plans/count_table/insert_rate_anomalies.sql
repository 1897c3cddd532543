SELECT *, median(insert_count::DOUBLE) OVER w AS usual_count, mad(insert_count::DOUBLE) OVER w AS spread,
    if(insert_count > usual_count, 'high', 'low') AS direction
FROM stored_hours WINDOW w AS (PARTITION BY db_name, hour(hour_start))
QUALIFY count(*) OVER w >= 7 AND abs(insert_count - usual_count) > 6 * greatest(spread, 1)
