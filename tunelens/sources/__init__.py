"""Reading the listening tables and writing the job stores."""
