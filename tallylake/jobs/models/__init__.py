"""Predictive models for late payments, lead conversion and revenue."""
