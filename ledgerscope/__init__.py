"""ledgerscope: Spark-native financial and commercial analytics.

Four families of jobs, each a set of lazy DataFrame operators:

* filing screen: nested company-facts documents to a company-year panel,
  ratios, a 0-100 watch score, a watch list and industry summaries;
* retail analytics: raw invoice lines to clean sales, KPIs and RFM segments;
* event study: market series around dated events (as-of anchor, windows, moves);
* what-if margins: market profiles under price, currency and cost shocks.
"""

__version__ = "0.1.0"
