"""Reading sources and the warehouse store."""
