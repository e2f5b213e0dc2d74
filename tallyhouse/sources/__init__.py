"""Read tables with declared schemas, and publish multi-table loads atomically."""
