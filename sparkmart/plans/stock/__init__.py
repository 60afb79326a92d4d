"""Stock-outs and what they cost."""

from sparkmart.plans.stock.jobs import run_stock_out_spells, stock_out_spells

__all__ = ["run_stock_out_spells", "stock_out_spells"]
