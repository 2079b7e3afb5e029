"""Reading landed responses and the bar tables; writing tables safely."""
