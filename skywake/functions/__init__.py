"""Native column expressions for time, geometry and addresses. All run in the JVM."""
