SELECT * FROM g_state_rollup
