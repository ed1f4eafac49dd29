-- Means over each row's earlier rows.
-- uses: rating_history
SELECT this.match_id, this.player_id,
    avg(earlier.player_perf) FILTER (earlier.match_no > this.match_no - 5) AS form_5,
    count(*) FILTER (epoch_us(this.kickoff) - epoch_us(earlier.kickoff) <= 720 * 3600000000) AS matches_30d,
    avg(earlier.player_perf)
        FILTER (epoch_us(this.kickoff) - epoch_us(earlier.kickoff) <= 720 * 3600000000) AS form_30d,
    this.match_no - coalesce(max(earlier.match_no) FILTER (earlier.delta >= 0), 0) AS rising_streak
FROM rating_history AS this
JOIN rating_history AS earlier ON earlier.player_id = this.player_id AND earlier.match_no <= this.match_no
GROUP BY this.match_id, this.player_id, this.match_no
