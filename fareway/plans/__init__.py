"""Composed jobs: the warehouse build, analytical queries, reports and batch loads."""
