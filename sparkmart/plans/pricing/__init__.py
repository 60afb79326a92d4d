"""List prices valid on sale days, and how units react to prices."""

from sparkmart.plans.pricing.jobs import list_price_in_force, price_elasticity, run_list_price_in_force, run_price_elasticity

__all__ = ["list_price_in_force", "price_elasticity", "run_list_price_in_force", "run_price_elasticity"]
