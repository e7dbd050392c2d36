"""ledgerlake: a Spark-native sales warehouse.

Raw order exports are landed unchanged (bronze), cleaned into a typed table
(silver), and loaded incrementally into a star schema of customer, product,
representative and date dimensions around an order fact (gold). Marts, audits
and feed profiles are DataFrame functions over those tables.
"""

__version__ = "0.1.0"
