"""Jobs: loads, publication and analytics over the racing tables."""
