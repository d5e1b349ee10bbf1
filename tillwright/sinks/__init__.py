"""Writers for the file formats used by dashboards and spreadsheets."""
