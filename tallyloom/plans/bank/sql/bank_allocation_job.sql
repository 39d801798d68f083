FROM allocations WHERE option_1_prev_month_end IS NOT NULL AND option_3_realtime IS NOT NULL
