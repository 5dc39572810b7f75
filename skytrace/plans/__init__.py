"""End-to-end plans over a folder of tables, the dashboard reports and the SQL catalog."""
