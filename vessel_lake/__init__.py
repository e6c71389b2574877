"""Turn raw vessel position reports (AIS) into bronze, silver and gold tables on Spark."""
