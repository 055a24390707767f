"""Context sources that supplement the register: geocoded media incidents and air alerts.

Each measures something different, so their counts are compared with attack counts, never summed.
"""
