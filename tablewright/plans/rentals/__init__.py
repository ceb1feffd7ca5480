"""Analysis of late rental car returns and the minimum gap between rentals needed to prevent cancellations."""
