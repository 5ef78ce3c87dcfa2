"""Reports on skill demand, pay and vacancy trends. Most take the processed advert table."""
