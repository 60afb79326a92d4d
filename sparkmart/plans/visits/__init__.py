"""Visits to the shop and how far they get."""

from sparkmart.plans.visits.jobs import run_visit_funnel, run_visit_sessions, visit_funnel, visit_sessions

__all__ = ["run_visit_funnel", "run_visit_sessions", "visit_funnel", "visit_sessions"]
