"""Feed readers, file writers and JDBC transfer."""
