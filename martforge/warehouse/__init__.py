"""The star schema: four dimension tables and a fact table at order item grain.

Payments stay in the clean layer. They are recorded per order, and joining them to items would
count each payment once per item.
"""
