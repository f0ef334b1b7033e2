"""Historical data, partitioned by site and indexed so queries and refreshes avoid full scans."""
