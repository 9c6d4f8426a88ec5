"""Reading and writing trip data: stacked tables, monthly files, the raw trip
table with per-month commit markers, and the emission-factor file."""
