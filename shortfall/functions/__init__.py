"""Column expressions: text cleaning, number coercion, deals, pricing formulas, similarity."""
