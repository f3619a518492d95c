"""Writers: catalog tables, versioned tables, partitioned tables and exports."""
