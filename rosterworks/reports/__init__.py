"""Reports on headcount, attrition, retention, pay and the organisation.

Parameters are named after the ``rosterworks.populations`` dataset they expect: ``employees``,
``reported`` or ``spells``. Window functions run only over rows already aggregated to the month or
day grain of the reporting calendar.
"""
