"""Dealer, price and demand analytics using connected components and statistical models."""
