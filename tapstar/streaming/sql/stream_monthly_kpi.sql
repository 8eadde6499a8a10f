SELECT * FROM kpi_monthly_by_mode
