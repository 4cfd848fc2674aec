"""Traffic reports over valid readings, for planners and commuters."""
