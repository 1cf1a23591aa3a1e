SELECT * FROM g_year_pivot
