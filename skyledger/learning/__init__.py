"""A deliberately coarse model that predicts whether an oblast records an attack on a UTC day.

Features use only data from prior days. A day without records is treated as unknown unless an
audit verifies it, and a model must pass explicit promotion gates to replace the champion.
"""
