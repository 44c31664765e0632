"""Statistical models of spend, purchases and store revenue."""
