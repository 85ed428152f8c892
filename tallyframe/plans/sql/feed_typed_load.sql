-- Every feed row with typed date and value and the revision flag.
SELECT {{_feed_typed_expr}} FROM cumulative_feed
