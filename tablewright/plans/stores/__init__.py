"""Weekly store sales: exploration, cleaning, and OLS, ridge and lasso regression."""
