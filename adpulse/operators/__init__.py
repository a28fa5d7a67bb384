"""DataFrame operators over the log and its reports.

Each operator takes and returns DataFrames and composes with
``DataFrame.transform``; none collects data to the driver.
"""
