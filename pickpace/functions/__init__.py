"""Column expressions for timestamp arithmetic, fiscal labels, pricing, and order and consignment business rules."""
