"""visaledger: a Spark warehouse for public work-visa sponsorship data.

Bronze labour-condition filings and petition decisions go in; a typed,
de-duplicated, classified fact table, an employer dimension, aggregate marts,
report feeds, gold tables and data-quality checks come out. Every step is a
DataFrame function planned by Catalyst; see README.md for the layout.
"""

__version__ = "0.1.0"
