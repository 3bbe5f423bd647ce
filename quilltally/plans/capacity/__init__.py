"""Platform load analysis and capacity planning."""
