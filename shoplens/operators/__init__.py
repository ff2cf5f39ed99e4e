"""Reusable table operators: order-grain facts with fan-out weights and exact distributed ranking."""
