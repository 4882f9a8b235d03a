"""tallyhouse: a Spark-native dimensional warehouse for merchant payments.

It stages payment and merchant feeds, keeps merchant history as a type-2 slowly
changing dimension with placeholders for late-arriving merchants, reloads only the
payment dates that new data touches, and computes trailing-window payment and
rejection KPIs for all merchants at once, with DataFrame operations throughout.
"""
