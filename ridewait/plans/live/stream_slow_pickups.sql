-- Each live pickup against all served rides of its zone and hour of the day.
SELECT * EXCLUDE (shorter), shorter / nullif(peer_count, 0) AS shorter_share,
       peer_count > 0 AND 10 * shorter >= 9 * peer_count AS slow
FROM (
    SELECT p.record_no, p.ride_id, p.zone, p.wait_time, count(peer.ride_id) AS peer_count,
           count(*) FILTER (peer.wait_time < p.wait_time) AS shorter
    FROM topic_messages p LEFT JOIN zoned_rides peer
      ON peer.zone = p.zone AND hour(peer.ts) = hour(p.ts)
    WHERE p.msg_type = 'PKP' AND p.zone IS NOT NULL
    GROUP BY ALL
)
