"""Writers for files, tables, JDBC databases, serving stores and topics."""
