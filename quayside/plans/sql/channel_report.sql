-- Channels with enough booked ledger entries.
-- Parameter :min_entries is bound by name; a missing value is an error.
SELECT channel_code,
       count(1) AS entries,      -- every ledger row of the channel
       sum(amount) AS amount_sum -- NULL amounts are skipped; NULL when none
FROM premium_entries
GROUP BY channel_code
-- keep only channels at or above the threshold
HAVING count(1) >= :min_entries
