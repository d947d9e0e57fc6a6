"""Column expressions for the string and date semantics shared by both ERP systems."""
