"""Billing, payer, care and provider reports and models that supplement the five marts."""
