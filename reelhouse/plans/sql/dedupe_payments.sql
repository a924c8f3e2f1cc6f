SELECT * FROM dpay
